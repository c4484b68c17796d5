-- Middle-school names merged into one level.
SELECT id, name,
       CASE WHEN ends_with(name, ' Middle School') OR name = 'HA Mossy Ford MS' THEN 'Non-Ozone MS' ELSE name END AS school_group
FROM schools
