-- URI passwords and key=value secrets in task log text replaced by '***', with the number of replacements.
WITH l AS (SELECT * FROM task_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY log_id) = 1),
s1 AS (
  SELECT log_id, text,
         regexp_replace(text, '(//[^/\s:]*:)[^/\s]*(@[^/\s@]*)', '\1***\2', 'g') AS t1
  FROM l
)
SELECT log_id,
       regexp_replace(t1, '(?i)\b(password|passwd|secret|token|api_key)(=|: )[^\s,"'']+', '\1\2***', 'g') AS masked_text,
       CAST(len(regexp_extract_all(text, '(//[^/\s:]*:)[^/\s]*(@[^/\s@]*)'))
            + len(regexp_extract_all(t1, '(?i)\b(password|passwd|secret|token|api_key)(=|: )[^\s,"'']+')) AS BIGINT) AS n_masked
FROM s1
