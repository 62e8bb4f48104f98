-- The staging history with each city stripped and lower-cased.
SELECT *, lower(regexp_replace(ciudad, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelling
FROM checked_history
