"""DuckDB expressions shared by the `*_sql` modules."""


def words(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^ \t\r\n]+')"


def strip_whitespace_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def normalized(text: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({text})), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')"


def edit_distance_sql(
    reference: str, hypothesis: str, gap_cost: int = 1, substitution_cost: int = 1
) -> str:
    """Build SQL for the Levenshtein distance between two word lists, computing the matrix row by row."""
    return f"""list_reduce(
        list_transform(range(1, len({reference}) + 1), lambda i: [i]),
        lambda above, i: list_reduce(
            list_transform(range(1, len({hypothesis}) + 1), lambda j: [j]),
            lambda line, j: list_append(line, least(
                line[-1] + {gap_cost},
                above[j[1] + 1] + {gap_cost},
                above[j[1]] + CASE WHEN {reference}[i[1]] = {hypothesis}[j[1]] THEN 0 ELSE {substitution_cost} END)),
            [i[1] * {gap_cost}]),
        range(0, (len({hypothesis}) + 1) * {gap_cost}, {gap_cost}))[-1]"""
