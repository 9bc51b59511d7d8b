-- The rows of `records`, with `doc` set where the content is a JSON object.
SELECT *, if(json_valid(content) AND regexp_matches(content, '^\s*\{'), content, NULL) AS doc
FROM records
