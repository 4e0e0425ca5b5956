SELECT CASE WHEN regexp_matches(trim(code), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(code) AS INTEGER) END AS code,
       CASE name WHEN 'MEXICO Air Sea, and Not Reported (I-94, no land arrivals)' THEN 'MEXICO'
                 WHEN 'BOSNIA-HERZEGOVINA' THEN 'BOSNIA AND HERZEGOVINA'
                 WHEN 'INVALID: CANADA' THEN 'CANADA'
                 WHEN 'CHINA, PRC' THEN 'CHINA'
                 WHEN 'GUINEA-BISSAU' THEN 'GUINEA BISSAU'
                 WHEN 'INVALID: PUERTO RICO' THEN 'PUERTO RICO'
                 WHEN 'INVALID: UNITED STATES' THEN 'UNITED STATES'
                 ELSE name END AS name
FROM country_codes
