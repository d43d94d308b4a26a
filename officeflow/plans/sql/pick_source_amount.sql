SELECT form_id, session_id,
       CASE WHEN length(usd_text) > 0 THEN 'USD' WHEN length(eur_text) > 0 THEN 'EUR'
            WHEN length(rub_text) > 0 THEN 'RUB' END AS source_currency,
       CASE WHEN length(usd_text) > 0 THEN usd_text WHEN length(eur_text) > 0 THEN eur_text
            WHEN length(rub_text) > 0 THEN rub_text END AS source_text
FROM form_states
