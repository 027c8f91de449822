-- Delivered trips beside the zone they started in, for zones that lie in a real borough.
-- :trips and :zones name the raw tables; {excluded} lists the boroughs that aren't real ones.
-- Trips that start in no listed zone are left out.
SELECT trips.*, zones.Borough, zones.Zone
FROM IDENTIFIER(:trips) AS trips
INNER JOIN IDENTIFIER(:zones) AS zones ON zones.LocationID = trips.PULocationID
WHERE zones.Borough NOT IN ({excluded})
