WITH stages AS (SELECT DISTINCT run_id AS stage FROM feed_payloads),
upserted AS (
    SELECT entity, run_id, content
    FROM {{landed_elements}}
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity, run_id, record_id ORDER BY page_no DESC, record_no DESC
    ) = 1
),
decided AS {{verdicts_by_stage}},
published AS (
    SELECT stage AS gold_run_id, any_value(net) AS gold_ca_net
    FROM decided
    GROUP BY stage
    HAVING bool_and(verdict = 'passed')
)
SELECT
    stage AS run_id, target_table, total_rows, blocking, rejets, avertissements, verdict,
    gold_run_id, gold_ca_net
FROM decided
ASOF LEFT JOIN published ON stage >= gold_run_id
