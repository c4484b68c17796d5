-- Distinct campaign projection of the contacts.
SELECT DISTINCT id AS parent_id, lastname, utm_source__c AS utm_source, utm_medium__c AS utm_medium,
       utm_campaign__c AS utm_campaign, utm_content__c AS utm_content, uuid__c AS parent_uuid
FROM contacts
