WITH days AS (
    SELECT investor_id, transaction_date, count(*) OVER (PARTITION BY investor_id, transaction_date) AS n, {
        'state': last(state IGNORE NULLS) OVER so_far,
        'city': last(city IGNORE NULLS) OVER so_far,
        'city_tier': last(city_tier IGNORE NULLS) OVER so_far,
        'kyc_status': last(if(kyc_repaired, NULL, kyc_status) IGNORE NULLS) OVER so_far
    } AS held
    FROM validated_transactions WHERE defect IS NULL AND investor_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY investor_id ORDER BY transaction_date, seq)
    QUALIFY seq = max(seq) OVER (PARTITION BY investor_id, transaction_date)
), starts AS (
    SELECT investor_id, transaction_date AS valid_from, held FROM days
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY investor_id ORDER BY transaction_date)
), versions AS (
    SELECT *, row_number() OVER dated AS version, lead(valid_from) OVER dated AS valid_to FROM starts
    WINDOW dated AS (PARTITION BY investor_id ORDER BY valid_from)
)
SELECT v.investor_id, version::INT AS version, valid_from, valid_to, v.held.state, v.held.city, v.held.city_tier,
    v.held.kyc_status, sum(n)::BIGINT AS transaction_count
FROM days d ASOF JOIN versions v ON d.investor_id = v.investor_id AND transaction_date >= valid_from
GROUP BY ALL
