SELECT * FROM {{silver_verdicts}}
