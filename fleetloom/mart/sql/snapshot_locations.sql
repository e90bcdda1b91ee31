SELECT vehicle_id, date_snapshot,
    fleetio_group_ancestry, site_owner, site, city, city_short, state, state_short, supply_region,
    supply_region_short, city_is_launched, country, country_short, region, region_short,
    mega_region, mega_region_short, site_maintenance_type, timezone, location, is_in_investigation
FROM {{located_rows}}
