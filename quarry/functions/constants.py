"""Fixed values that the jobs' results depend on."""

# The fifteen language tags of the Q&A clustering, in list order.  A question's x
# coordinate is its tag's zero-based position in this list times LANGUAGE_SPREAD.
LANGUAGES = (
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
)

# Distance between neighbouring languages on the x axis.
LANGUAGE_SPREAD = 50000

# Seed vectors drawn per language, the seed of the draw, the k-means stopping
# threshold on the summed squared centroid moves and the round limit.
SEEDS_PER_LANGUAGE = 3
SEED = 50000
CONVERGENCE = 20
MAX_ROUNDS = 122

# Time-use activity classes.  A column belongs to the first class that has a prefix
# the column name starts with; columns matching no prefix are ignored.
ACTIVITY_CLASSES = (
    ("primary", ("t01", "t03", "t11", "t1801", "t1803")),
    ("working", ("t05", "t1805")),
    ("other", ("t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14",
               "t15", "t16", "t18")),
)

# Record linkage: the nine comparison scores in file order, the zero-based positions
# of the five that make up a pair's score, and the threshold for a likely match.
MATCH_SCORE_NAMES = (
    "cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2", "cmp_sex",
    "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz",
)
MATCH_SCORE_POSITIONS = (2, 5, 6, 7, 8)
MATCH_THRESHOLD = 4.0
MATCH_HEADER_PREFIX = '"id_1"'

# Flight code tables and the 24 positional fields of an on-time record.
CARRIER_TABLE = "L_UNIQUE_CARRIERS"
AIRPORT_TABLE = "L_AIRPORT_ID"
CITY_TABLE = "L_CITY_MARKET_ID"
FLIGHT_FIELDS = (
    "day_of_month", "day_of_week", "fl_date", "unique_carrier", "airline_id",
    "origin_airport_id", "origin_city_market_id", "origin_state_abr", "dest_airport_id",
    "dest_city_market_id", "dest_state_abr", "crs_dep_time", "dep_time", "dep_delay_new",
    "taxi_out", "wheels_off", "wheels_on", "taxi_in", "crs_arr_time", "arr_time",
    "arr_delay", "cancelled", "cancellation_code", "diverted",
)
# Positions read from an on-time record: date, carrier, origin airport, origin city,
# destination airport, destination city and arrival delay.
FLIGHT_POSITIONS = {
    "fl_date": 2, "carrier": 3, "origin_airport_id": 5, "origin_city_id": 6,
    "dest_airport_id": 8, "dest_city_id": 9, "arr_delay": 20,
}

# Article dump: a line is "<page><title>TITLE</title><text>TEXT</text></page>",
# The title starts at zero-based offset 14 and the text ends 16 characters before
# the end of the line.
ARTICLE_TITLE_OFFSET = 14
ARTICLE_SEPARATOR = "</title><text>"
ARTICLE_TAIL = 16

# Words of a page or corpus report.
TOP_WORDS = 20
