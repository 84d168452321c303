SELECT external_id, request_id, subject_id, hadm_id, requested_at AS created_at, replace(json_object(
    'age_at_admission', if(isfinite(age_at_admission), age_at_admission, NULL),
    'length_of_stay_days', if(isfinite(length_of_stay_days), length_of_stay_days, NULL),
    'prior_admissions', if(isfinite(prior_admissions), prior_admissions, NULL),
    'gender', gender, 'admission_type', admission_type, 'insurance', insurance
)::VARCHAR, '":5e-324', '":4.9E-324') AS payload -- The JVM spells the smallest double with two digits.
FROM scoring_requests
WHERE length(external_id) BETWEEN 1 AND 200
QUALIFY request_id = min(request_id) OVER (PARTITION BY external_id)
