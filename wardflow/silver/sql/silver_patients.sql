-- uses: judged_patients
SELECT * EXCLUDE (rejection_reason) FROM judged_patients WHERE rejection_reason IS NULL
