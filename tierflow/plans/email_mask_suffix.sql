-- E-mail addresses with all but the last two characters starred.
SELECT source_file, ad_email,
  CASE WHEN length(ad_email) >= 3 THEN repeat('*', length(ad_email) - 2) || right(ad_email, 2) ELSE ad_email END AS masked_email
FROM employee_feed
