"""Default profile: the dimensions, tag classes, bands and rule sets.

Everything here is plain data; operators turn it into ``Column``
expressions, so another profile can be passed without code changes.
"""

from __future__ import annotations

# Scenario dimensions: weekdays in calendar order, the sampled hours and the
# area contexts of the grid.
DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKEND_DAYS = ["Saturday", "Sunday"]
HOURS = [6, 9, 12, 15, 18, 21, 23]
AREAS = ["residential", "commercial", "market", "industrial", "transit", "educational", "mixed"]
LEVELS = ["low", "medium", "high"]            # report order
MODEL_CLASS_ORDER = ["high", "low", "medium"]  # alphabetical: argmax tie order
TIME_BUCKETS = ["morning", "afternoon", "evening", "late_night"]
CROWD_LEVELS = ["low", "medium", "high"]

# Box half-width (degrees) around a city centre that holds candidate features.
BOX_PAD_DEG = 0.15

# Infrastructure classes by exact tag match: class -> (tag key, accepted values).
# ``None`` values mean "any value of the key". Roads are lines only.
FEATURE_CLASSES = [
    ("police", "amenity", ["police"]),
    ("bus_stop", "highway", ["bus_stop"]),
    ("bus_station", "amenity", ["bus_station"]),
    ("rail", "railway", ["station", "halt"]),
    ("stop_position", "public_transport", ["stop_position"]),
    ("lamp", "highway", ["street_lamp"]),
    ("education", "amenity", ["school", "college", "university"]),
    ("landuse_commercial", "landuse", ["commercial"]),
    ("landuse_residential", "landuse", ["residential"]),
    ("landuse_industrial", "landuse", ["industrial"]),
    ("landuse_retail", "landuse", ["retail"]),
    ("road", "highway", None),
]
LINE_ONLY_CLASSES = {"road"}

# Radii in metres for each measure of the infrastructure profile.
RADIUS_M = {
    "police": 5000.0,
    "transport": 3000.0,
    "lamp": 2000.0,
    "road": 5000.0,
    "landuse": 5000.0,
    "education": 5000.0,
}
ROAD_RADIUS_KM = 5.0

# Coverage notes, in output order: the text of each missing-layer note.
NOTE_POLICE = "no police data"
NOTE_TRANSPORT = "no public transport data"
NOTE_LAMPS = "no street light data"
NOTE_ROADS = "no road network data"
NOTE_LANDUSE = "no landuse data"
NOTE_EDUCATION = "no education data"
NOTE_INVALID_ANCHOR = "invalid anchor"

# Scorecard bands: ordered (threshold, points); first match wins.
RATE_BANDS = [(200, 3), (100, 2), (50, 1)]           # value >= threshold
GROWTH_MIN = 0.10                                     # growth > 0.10 -> 1
SHARE_BANDS_GE = [(0.20, 3), (0.05, 2)]               # share >= threshold
LAMP_BANDS = [(50, 5), (20, 4), (5, 3), (1, 2)]       # lamps >= threshold
LAMP_UNKNOWN = 3
POLICE_KM_BANDS = [(1.0, 3), (3.0, 2), (5.0, 1)]      # km <= threshold
TRANSPORT_BANDS = [(30, 3), (10, 2), (1, 1)]          # count >= threshold
DENSITY_BANDS = [(20, 3), (12, 2), (6, 1)]            # km/km2 >= threshold
LEVEL_CUTS = [(6, "low"), (12, "medium")]             # score <= cut, else high

DEFAULT_SEVERITY = 1
LABEL_SOURCE = "rule_based_public_data_proxy"
DEFAULT_THRESHOLD = 0.20
THRESHOLD_CANDIDATES = [round(0.20 + 0.05 * i, 2) for i in range(11)]
BASELINE_THRESHOLD = 0.50
MAX_MACRO_F1_DROP = 0.05

# Display label fix-ups applied after capitalising words, in this order.
LABEL_REPLACEMENTS = [
    ("Ipc", "IPC"),
    ("Sec ", "Sec. "),
    ("Kna ", "K&A "),
    ("Itp ", "ITP "),
    ("Pocso", "POCSO"),
    ("&Amp;", "&"),
]

# Category keys hidden from the option lists of each client.
HIDDEN_BY_BOTH = [
    "dowry_related_death",
    "abetment_of_suicide",
    "cruelty_by_spouse_or_family",
    "dowry_law_offences",
    "domestic_abuse_law",
]
HIDDEN_BY_DASHBOARD = HIDDEN_BY_BOTH + [
    "sexual_assault_minor",
    "attempted_sexual_assault_minor",
    "outraging_modesty_minor",
    "verbal_insult_minor",
    "child_protection_assault_grave",
    "child_protection_assault",
    "child_protection_harassment",
    "child_protection_explicit_material",
    "child_protection_other",
    "child_protection_unnatural",
]
CLIENT_HIDDEN = {"web": HIDDEN_BY_BOTH, "dashboard": HIDDEN_BY_DASHBOARD}

# Categories reported in the per-category top-five table.
TOP_CATEGORY_KEYS = [
    "homicide_of_women",
    "acid_attack",
    "sexual_assault_total",
    "abduction_total",
    "human_trafficking",
    "online_offences_total",
    "child_protection_total",
    "cruelty_by_spouse_or_family",
]
GRAND_TOTAL_KEY = "total_offences_against_women"

# Default selections of the cascading option lists.
CASCADE_SELECTIONS = [
    ("city", "Meravali"),
    ("day_of_week", "Monday"),
    ("area_context", "market"),
    ("complaint_type_clean", "homicide_of_women"),
]

DISCLAIMER = (
    "Rule-based awareness indicator built from public statistics and map data; "
    "not a prediction of events. Confidences are model confidence, not event probability."
)
