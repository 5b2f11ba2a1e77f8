SELECT * EXCLUDE (verdicts, failed, outcome) FROM (${judged_trips}) WHERE verdicts[6]
