SELECT month, sip_inflow_crore
FROM sip_months
WHERE isfinite(sip_inflow_crore)
ORDER BY sip_inflow_crore DESC, month
LIMIT 1
