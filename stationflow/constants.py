"""Fixed values of the rebalancing domain. Every job takes them as keyword
arguments, so these are only defaults."""

# Rebalancing depot: the van starts every route here. Its id in leg costs.
DEPOT_ID = -1
DEPOT_LAT = 55.973447
DEPOT_LON = -3.157453

# Positions become grouping keys after rounding to this many decimals.
COORD_DECIMALS = 5

# Bikes at each station at the start of the day (slot 0 of 24).
START_STOCK = 5.0
HOURS_PER_DAY = 24

# Van shift costs: the van crew's wage per hour worked, fuel use per 100 km.
WAGE_PER_HOUR = "9.20"
FUEL_LITRES_PER_100KM = "7.6"
DEFAULT_FUEL_PRICE = "1.20"

# Number of busiest stations a hotspot tour visits.
HOTSPOT_COUNT = 10

# Straight-line leg estimates: mean Earth radius in metres and van speed.
EARTH_RADIUS_M = 6371008.8
ESTIMATE_SPEED_MPS = 10

# WGS-84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

# Parameters of the standard period reports.
DEFAULT_WEEK = 2
DEFAULT_DAY = 2
DEFAULT_HOUR = 16
