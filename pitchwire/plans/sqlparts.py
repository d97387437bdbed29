"""DuckDB SQL fragments stating the label rules, for checking queries.

The checking queries run over the same Parquet tables registered as views
under their table names; tests compare each job with its query.
"""

# Word characters for the city patterns: letters of any script, digits, "_".
_W = r"[\p{L}\p{Nd}_]"

CITY = (
    "CASE WHEN regexp_matches(lower(coalesce(user_location, '')), "
    rf"'(^|[^{_W[1:-1]}])(new\s*)?delhi($|[^{_W[1:-1]}])') THEN 'Delhi' "
    "WHEN regexp_matches(lower(coalesce(user_location, '')), "
    rf"'(^|[^{_W[1:-1]}])mumbai($|[^{_W[1:-1]}])') THEN 'Mumbai' END"
)

VERIFIED = "coalesce(lower(trim(user_verified)) = 'true', false)"

VERIFIED_FLAG = "coalesce(lower(user_verified) = 'true', false)"

LOOSE_TEAM = "coalesce(contains(lower(hashtags), 'rcb') OR contains(lower(hashtags), 'csk'), false)"

BRACKETED_TEAM = r"coalesce(regexp_matches(lower(hashtags), '\[[^\n]*?(rcb|csk)[^\n]*?\]'), false)"

EVENT_TIME = (
    "CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    "THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END"
)

BOOL_WORD = r"lower(regexp_replace(user_verified, '^\s+|\s+$', '', 'g'))"

BATCH_BOOLEAN = (
    f"CASE WHEN {BOOL_WORD} IN ('t','tr','tru','true','y','ye','yes','on','1') THEN true "
    f"WHEN {BOOL_WORD} IN ('f','fa','fal','fals','false','n','no','of','off','0') THEN false END"
)

BATCH_OK = f"(user_verified IS NULL OR {BATCH_BOOLEAN} IS NOT NULL)"

TWEET_COLUMNS = (
    "row_no, user_name, user_location, user_description, user_created, user_followers, user_friends, "
    "user_favourites, user_verified, date, text, hashtags, source, is_retweet"
)


def window_start(t: str) -> str:
    """Start of the epoch-aligned 10-second window, as a UTC timestamp."""
    return f"make_timestamp(CAST(floor(epoch({t}) / 10) * 10 AS BIGINT) * 1000000)"


def fmt(t: str) -> str:
    return f"strftime({t}, '%Y-%m-%d %H:%M:%S')"
