-- uses: judged_admissions
SELECT * EXCLUDE (rejection_reason) FROM judged_admissions WHERE rejection_reason IS NULL
