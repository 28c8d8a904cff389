"""Default rule sets of the profiler.

These values define what the metrics mean, so they are stated here once and
passed to the operators as parameters.
"""

# Statuses counted as open: still waiting for work.
OPEN_STATUSES = ("UNCONFIRMED", "ASSIGNED", "NEW", "REOPENED", "NEEDINFO", "NEEDSINFO")

# Statuses counted as closed. CONFIRMED and VERIFIED are deliberately neither
# open nor closed.
CLOSED_STATUSES = ("CLOSED", "RESOLVED")

# The resolution counted as fixed, whatever the status.
FIXED_RESOLUTION = "FIXED"

# Keyword categories, matched as substrings of the lower-cased summary
# (so "cheap" matches "heap"). "unautheticated" is spelled as the profiler
# has always matched it.
CATEGORY_KEYWORDS = {
    "security": (
        "security", "secure", "insecure", "unsecure", "secured", "non-secure",
        "vulnerable", "vulnerability", "overflow", "overflows", "unauthorized",
        "unautheticated", "injection", "format string", "use-after-free",
        "use after free",
    ),
    "memory": (
        "memory", "heap", "stack", "invalid pointer", "sigsegv", "address 0x",
        "segmentation", "double free",
    ),
    "io": ("i/o", "disk", "hdd", "ssd"),
    "network": ("network", "internet"),
}

CATEGORIES = tuple(CATEGORY_KEYWORDS)

# The stored scalar that counts each keyword category.
CATEGORY_METRICS = {"security": "security_bugs", "memory": "memory_bugs", "io": "io_bugs", "network": "network_bugs"}

# Function-like names in a lower-cased summary: either a name with at least
# two underscores after its first character (the tail may hold '^' or '.'),
# or any name followed by an optional space and empty parentheses. The first
# alternative is tried first at each position. A "+" after a quantifier only
# saves attempts that can't succeed.
FUNCTION_PATTERN = r"[a-z_][a-z0-9]*+_[a-z0-9_]*_[a-z0-9^.]*+|[a-z0-9_]++ ?\(\)"

# A text without this and without "()" has no such name.
FUNCTION_UNDERSCORES = "_[^_]*_"

# A frame of a call stack in a lower-cased summary, with its function's name as the group.
FRAME_PATTERN = r"#[0-9]+ +(?:0x[0-9a-f]+ in )?([^ (]+) ?\("

# Assignee tokens: maximal runs of the letters a to z, without lower-casing.
NAME_TOKEN_PATTERN = r"[a-z]+"

# Summary words for the product vocabulary: split on single spaces, keep
# words of at least this many characters (that is, longer than three).
MIN_WORD_LENGTH = 4

# The store's scalar and histogram metrics, with their column families, in the
# order a profiling run writes them.
METRIC_FAMILIES = {
    "tot_bugs": "general",
    "bugs_fixed": "status",
    "bugs_per_function": "code",
    "bugs_per_year": "time",
    "bugs_per_hour": "time",
    "bugs_per_program": "code",
    "bugs_per_component": "code",
    "bugs_open": "status",
    "bugs_closed": "status",
    "bugs_invalid": "status",
    "memory_bugs": "type",
    "security_bugs": "type",
    "io_bugs": "type",
    "network_bugs": "type",
    "italian_users": "users",
    "bugs_languages": "languages",
    "bugs_per_user": "users",
}

SCALAR_METRICS = (
    "tot_bugs", "bugs_fixed", "bugs_open", "bugs_closed", "bugs_invalid",
    "memory_bugs", "security_bugs", "io_bugs", "network_bugs", "italian_users",
)

HISTOGRAM_METRICS = (
    "bugs_per_function", "bugs_per_year", "bugs_per_hour", "bugs_per_program",
    "bugs_per_component", "bugs_per_user", "bugs_languages",
)

ALL_METRICS = tuple(METRIC_FAMILIES)

# Lists in the report hold this many entries (their titles say "Top 10").
REPORT_TOP_K = 11

# A row is late when its change time lies more than this many days before the
# newest change already seen for its dataset in earlier slices.
LATE_AFTER_DAYS = 365
