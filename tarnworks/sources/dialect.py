"""The library's CSV dialect, defined as options for Spark's CSV reader and writer."""

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
DIALECT = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
