-- uses: dim_clinical_codes
SELECT * FROM dim_clinical_codes
WHERE code IN ('44054006', 'E08', 'E09', 'E10', 'E11', 'E13')
   OR regexp_matches(description, '[Dd][Ii][Aa][Bb][Ee][Tt][Ee][Ss]')
