-- Every offer with the earliest offer date of its application.
SELECT id, round_application__c, account_school__c, offer_date__c,
       min(offer_date__c) OVER (PARTITION BY round_application__c) AS first_offer_date
FROM offers
