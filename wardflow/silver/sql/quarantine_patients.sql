-- uses: judged_patients
SELECT * FROM judged_patients WHERE rejection_reason IS NOT NULL
