WITH audited AS (
    SELECT 'admissions' AS dataset,
        unnest(['admittime', 'dischtime', 'deathtime', 'edregtime', 'edouttime']) AS column_name
    UNION ALL SELECT 'labevents', unnest(['charttime', 'storetime'])
    UNION ALL SELECT 'prescriptions', unnest(['starttime', 'stoptime'])
), texts AS (
    SELECT unnest(['admittime', 'dischtime', 'deathtime', 'edregtime', 'edouttime']) AS name,
        unnest([admittime, dischtime, deathtime, edregtime, edouttime]) AS text
    FROM admissions
    UNION ALL SELECT unnest(['charttime', 'storetime']), unnest([charttime, storetime]) FROM labevents
    UNION ALL SELECT unnest(['starttime', 'stoptime']), unnest([starttime, stoptime]) FROM prescriptions
), parsed AS (
    SELECT *, read_time(text) AS instant FROM texts
)
SELECT dataset, column_name, count(name) - count(text) AS null_values, count(instant) AS readable_values,
    count(text) - count(instant) AS unreadable_values,
    count(DISTINCT text) FILTER (instant IS NULL) AS distinct_unreadable,
    min(instant) AS earliest, max(instant) AS latest
FROM audited LEFT JOIN parsed ON name = column_name
GROUP BY ALL
