"""Business rule constants shared across jobs and used as parameter defaults."""

EXPORT_FILE_PATTERN = "*.snappy.parquet"
EARTH_RADIUS_KM = 6371.0

# Labels stored in the warehouse and shown on the dashboard.
UNKNOWN_AIRPORT = "DESCONOCIDO"
HIGH_CONFIDENCE = "alta"
MEDIUM_CONFIDENCE = "media"
LOW_CONFIDENCE = "baja"
NO_CONFIDENCE_DATA = "sin_dato"
SLOWER_THAN_USUAL = "mas_lento_que_lo_usual"
FASTER_THAN_USUAL = "mas_rapido_que_lo_usual"
AS_USUAL = "dentro_de_lo_normal"
DAY_NAMES = {
    "es": ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo"),
    "en": (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ),
}

# Confidence thresholds for airport estimates: distance from the track endpoint and number of other candidates.
HIGH_CONFIDENCE_METRES = 5_000
HIGH_CONFIDENCE_CANDIDATES = 1
MEDIUM_CONFIDENCE_METRES = 15_000

# Maximum plausible speed for aircraft in the data. A faster leg indicates an invalid position.
JUMP_KMH = 1500

# A longer gap between reports means the flight was out of coverage, and its activity during the gap is unknown.
COVERAGE_GAP_S = 600

# The export has no schedules or declared capacities, so both are estimated where there is enough historical data.
MIN_ROUTE_FLIGHTS = 5
MIN_CAPACITY_HOURS = 10
CAPACITY_PERCENTILE = 90
