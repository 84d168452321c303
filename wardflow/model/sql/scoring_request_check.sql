WITH checked AS (
    SELECT request_id, list_sort(list_distinct([
        if(isfinite(age_at_admission) AND age_at_admission BETWEEN 0 AND 120, NULL, 'age_at_admission'),
        if(isfinite(length_of_stay_days) AND length_of_stay_days BETWEEN 0 AND 365, NULL, 'length_of_stay_days'),
        if(isfinite(prior_admissions) AND prior_admissions BETWEEN 0 AND 1000
            AND prior_admissions = floor(prior_admissions), NULL, 'prior_admissions'),
        if(length(gender) BETWEEN 1 AND 20, NULL, 'gender'),
        if(length(admission_type) BETWEEN 1 AND 100, NULL, 'admission_type'),
        if(length(insurance) BETWEEN 1 AND 100, NULL, 'insurance')
    ])) AS reasons
    FROM scoring_requests
)
SELECT request_id, len(reasons) = 0 AS valid, reasons FROM checked
