"""Vocabulary queries in DuckDB SQL."""

from speechprep.queries.common_sql import words
from speechprep.queries.samples_sql import TRANSCRIPTS


def id_of(token: str) -> str:
    return f"(SELECT token_id::INT FROM vocab WHERE token = '{token}')"


def _decode_tokens_sql(ids_col: str) -> str:
    return f"""SELECT run_id, step, row_no, string_agg(token, '' ORDER BY place) AS text
    FROM (SELECT run_id, step, row_no, unnest({ids_col}) AS token_id, generate_subscripts({ids_col}, 1) AS place FROM outputs)
    JOIN vocab USING (token_id) WHERE NOT is_special GROUP BY ALL"""


DISTINCT_PREDICTIONS = "outputs AS (SELECT DISTINCT * FROM val_predictions)"

DECODED = f"""{DISTINCT_PREDICTIONS},
decoded AS (
    SELECT outputs.*,
           CASE WHEN pred_ids IS NOT NULL THEN coalesce(predicted.text, '') END AS hypothesis,
           CASE WHEN label_ids IS NOT NULL THEN coalesce(labelled.text, '') END AS reference
    FROM outputs
    LEFT JOIN ({_decode_tokens_sql("pred_ids")}) predicted USING (run_id, step, row_no)
    LEFT JOIN ({_decode_tokens_sql("label_ids")}) labelled USING (run_id, step, row_no))"""

TOKEN_DECODE = (
    f"WITH {DECODED} SELECT run_id, step, row_no, hypothesis, reference FROM decoded"
)

LABEL_UNMASK = f"""
WITH {DISTINCT_PREDICTIONS}
SELECT run_id, step, row_no, [CASE WHEN id = -100 THEN pad ELSE id END FOR id IN label_ids] AS labels,
       len([id FOR id IN label_ids IF id = -100])::INT AS n_masked
FROM (SELECT *, {id_of("<pad>")} AS pad FROM outputs)"""

VOCAB_BUILD = f"""
WITH {TRANSCRIPTS},
specials AS (SELECT * FROM (VALUES ('<pad>', 0), ('<unk>', 1), ('<bos>', 2), ('<eos>', 3)) t(token, token_id)),
uses AS (SELECT unnest({words("transcription")}) AS token FROM transcripts)
SELECT token, token_id::BIGINT AS token_id, true AS is_special, 0::BIGINT AS n_uses FROM specials
UNION ALL
SELECT token, 3 + row_number() OVER (ORDER BY count(*) DESC, token), false, count(*)
FROM uses ANTI JOIN specials USING (token) GROUP BY token"""

WORD_ENCODE = f"""
WITH texts AS (
    SELECT utterance_id, {words("raw_transcription")} AS said FROM eval_utterances WHERE raw_transcription IS NOT NULL),
encoded AS (
    SELECT utterance_id, list(coalesce(token_id, 1) ORDER BY place) AS ids, count(*) - count(token_id) AS n_unknown
    FROM (SELECT utterance_id, unnest(said) AS token, generate_subscripts(said, 1) AS place FROM texts)
    LEFT JOIN (SELECT * FROM ({VOCAB_BUILD}) WHERE NOT is_special) USING (token) GROUP BY utterance_id)
SELECT utterance_id, list_concat([2], ids, [3]) AS word_ids, len(said)::INT AS n_words,
       coalesce(n_unknown, 0)::INT AS n_unknown
FROM texts LEFT JOIN encoded USING (utterance_id)"""
