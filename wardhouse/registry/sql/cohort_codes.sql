-- uses: dim_clinical_codes
SELECT cohort, code, description, code_type, bool_or(rule_kind = 'code') AS by_code,
       bool_or(rule_kind = 'text') AS by_text
FROM dim_clinical_codes JOIN cohort_rules
    ON rule_kind = 'code' AND rule_value = code
    OR rule_kind = 'text' AND contains(
        translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        translate(rule_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    )
GROUP BY ALL
