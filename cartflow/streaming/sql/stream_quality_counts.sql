-- uses: quality_rule_counts
SELECT * FROM quality_rule_counts
