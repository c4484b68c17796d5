-- Parent contact id after the first colon of the prefixed CRM id.
SELECT salesforce_id, substr(salesforce_id, strpos(salesforce_id, ':') + 1, 50) AS parent_key FROM registrations
