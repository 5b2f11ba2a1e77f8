SELECT * FROM (${with_derived_columns}) WHERE ${is_clean}
