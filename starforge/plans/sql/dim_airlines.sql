SELECT airline_id, nullif(name, '\N') AS name, nullif(iata, '\N') AS iata, nullif(icao, '\N') AS icao,
       nullif(callsign, '\N') AS callsign, nullif(country, '\N') AS country, nullif(active, '\N') AS active
FROM airline_list WHERE trim(iata) IS NOT NULL AND trim(iata) NOT IN ('', '\N', '-')
