"""Default parameters of the analysis.

These are the values the crop pipeline has always used; every operator takes
them as keyword arguments so a study can change them.
"""

import datetime as _dt

# Analysis span: start inclusive, end exclusive.
SPAN_START = _dt.date(2015, 4, 1)
SPAN_END = _dt.date(2024, 10, 1)

# Half width, in degrees, of the square region around each site.
HALF_WIDTH = 0.03

# Optical scenes are kept only when their cloud cover is strictly below this.
CLOUD_MAX = 50.0

# Growing degree days: the daily mean is clamped to [base, cap], minus base.
GDD_BASE = 10.0
GDD_CAP = 30.0

# The month whose features explain yield (July).
FEATURE_MONTH = 7

# Growing season used for seasonal degree days: May to September.
SEASON_MONTHS = (5, 9)

# Years for which county yields are requested.
YIELD_YEARS = (2015, 2023)

# The yield record that counts: corn, yield, bushels per acre.
YIELD_COMMODITY = "CORN"
YIELD_STATISTIC = "YIELD"
YIELD_UNIT = "BU / ACRE"

# County name given to a site that lies in no county.
UNKNOWN_COUNTY = "UNKNOWN"

# Marker shown for a missing value in display tables ("no data").
NO_DATA = "データなし"

# Grid cell sizes, in degrees, for the equi-join keys of the spatial joins.
PIXEL_CELL = 0.1
SCENE_CELL = 1.0
COUNTY_CELL = 0.25

# Row gates of the yield models.
MIN_ROWS_REPORT = 5
MIN_ROWS_PEAK = 4

# Chart labels of the standardized July features.
FEATURE_LABELS = {
    "July_NDVI": "Greenness (NDVI)",
    "July_RVI": "Volume (RVI)",
    "July_GDD": "Heat Stress (GDD)",
}

# Pixel footprint side, in degrees, per sensor (30 m optical and radar grids, 0.01 degree weather grid).
PIXEL_SIZE_DEG = {"optical": 0.0003, "radar": 0.0003, "weather": 0.01}

# Bootstrap of the mean prediction error: replicates and seed.
BOOTSTRAP_REPLICATES = 200
BOOTSTRAP_SEED = 20240701

# Side of the cells, in degrees, of the common grid on which sensors are compared (about 1000 m).
GRID_SCALE = 0.01

# Distances below this, in degrees, are rounding errors.
NARROWEST = 1e-9

# Resamples behind the 95% band of a trend line, and the points drawn along the line.
TREND_REPLICATES = 1000
TREND_POINTS = 100

# Most pixel rows, and most sites with all their days, that one task holds on average.
PIXELS_PER_TASK = 300_000
SITES_PER_TASK = 20
