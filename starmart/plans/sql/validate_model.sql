SELECT rule, severity, (SELECT count(*) FROM exceptions e WHERE e.rule = rules.rule) AS exception_count, summary.*
FROM rules, summary
