WITH centred AS (
    SELECT backblast_id, region, ao AS site, pax_count,
           median(pax_count::DOUBLE) OVER same_site AS site_median
    FROM backblasts
    WHERE ao IS NOT NULL AND pax_count IS NOT NULL
    WINDOW same_site AS (PARTITION BY region, ao)
    QUALIFY count(*) OVER same_site >= 10
)
SELECT *, median(abs(pax_count - site_median)) OVER (PARTITION BY region, site) AS site_spread
FROM centred
QUALIFY pax_count <= 0 OR abs(pax_count - site_median) > 5 * greatest(site_spread, 1)
