SELECT * EXCLUDE (verdicts, failed, outcome), outcome AS first_failed_rule,
    array_to_string(failed, ',') AS failed_rules
FROM (${judged_trips})
WHERE outcome <> 'clean'
