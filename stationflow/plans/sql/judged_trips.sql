-- Every trip with the first cleaning rule that it breaks.
SELECT *, CASE
    WHEN NOT coalesce(regexp_matches(startstationname, '[^\pZ\x09-\x0D\x85]')
        AND regexp_matches(endstationname, '[^\pZ\x09-\x0D\x85]'), false) THEN 'no_station'
    WHEN NOT coalesce(abs(starttimems::HUGEINT) <= 9223372036854
        AND abs(endtimems::HUGEINT) <= 9223372036854, false) THEN 'no_time'
    WHEN endtimems <= starttimems THEN 'not_positive'
    WHEN endtimems::HUGEINT - starttimems > 10800000 THEN 'too_long'
END AS reason
FROM trips
