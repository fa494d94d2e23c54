"""SQL fragments shared by the reference SQL of the queries (DuckDB dialect)."""

# ASCII whitespace as a regex class, spelled out (RE2's \s leaves out VT).
WS = r"[ \t\n\x0B\f\r]"
WS_CHARS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"

# Cleaned words of a corpus line, as a list.
CLEAN_WORDS = (r"list_filter(regexp_split_to_array(regexp_replace(line, "
               r"'[\p{P}\p{S}\p{N}]', '', 'g'), '" + WS + "+'), lambda w: w <> '')")

# Base name of a corpus path.
FILE = "regexp_extract(path, '[^/]*$')"

# Raw tokens of a line (whitespace runs and single commas separate; trailing
# empty pieces dropped; an empty line gives one empty token).
RAW_TOKENS = (
    "CASE WHEN line = '' THEN [''] "
    "WHEN rtrim(line, " + WS_CHARS + "||',') = '' THEN []::VARCHAR[] "
    "ELSE regexp_split_to_array(rtrim(line, " + WS_CHARS + "||','), '"
    + WS + "+|,') END")
