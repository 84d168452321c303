-- uses: judged_admissions
SELECT * FROM judged_admissions WHERE rejection_reason IS NOT NULL
