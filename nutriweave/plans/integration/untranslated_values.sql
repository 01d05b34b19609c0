SELECT * FROM ${unmatched_values}
