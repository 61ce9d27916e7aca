"""DuckDB reference SQL for the ``frames`` queries that only parse fixed-offset fields."""

_TX_MARKER_CTES = """
WITH spelled AS (SELECT source, seq, hex(payload) AS digits FROM wal_frames),
tagged AS (
    SELECT source, seq, chr(TRY_CAST('0x' || digits[1:2] AS INT)) AS tag,
           CASE WHEN digits[1:2] = '42' AND length(digits) >= 42 THEN {
               'lsn': CAST(CAST(unhex(digits[3:18]) AS BIT) AS BIGINT),
               'micros': CAST(CAST(unhex(digits[19:34]) AS BIT) AS BIGINT),
               'xid': CAST('0x' || digits[35:42] AS BIGINT)} END AS fields
    FROM spelled),
begun AS (
    SELECT source, seq, tag,
           CASE WHEN fields.micros BETWEEN -63082281600000000 AND 252455615999999999 THEN {
               'lsn': fields.lsn,
               'commit_ts': make_timestamp(fields.micros + 946684800000000) AT TIME ZONE 'UTC',
               'xid': fields.xid} END AS opens
    FROM tagged),
marked AS (
    SELECT f.*, m.seq AS marker_seq, m.tag AS marker_tag, m.opens AS tx
    FROM begun f ASOF LEFT JOIN (SELECT * FROM begun WHERE tag IN ('B', 'C')) m
      ON m.source = f.source AND m.seq < f.seq)
"""

PG_EPOCH_TIMESTAMP = f"""{_TX_MARKER_CTES}
SELECT source, seq, opens.commit_ts FROM begun WHERE opens IS NOT NULL
"""

TX_CONTEXT_FILL = f"""{_TX_MARKER_CTES}
SELECT source, seq, tag, tx.lsn AS __tx_lsn, tx.commit_ts AS __tx_commit_ts, tx.xid AS __tx_id,
       if(tx IS NULL, NULL, row_number() OVER (PARTITION BY source, marker_seq ORDER BY seq))
           AS __m_ord
FROM marked WHERE tag IN ('I', 'U', 'D', 'T')
"""

TX_ORDINAL = f"""
SELECT source, seq, __tx_lsn, __m_ord FROM ({TX_CONTEXT_FILL}) WHERE __m_ord IS NOT NULL
"""

TX_FRAMING_AUDIT = f"""{_TX_MARKER_CTES}
SELECT source, seq, tag, if(tag = 'B', 'nested_begin', 'outside_transaction') AS problem, marker_seq
FROM marked
WHERE (tag = 'B' AND marker_tag = 'B')
   OR (tag IN ('I', 'U', 'D', 'T') AND marker_tag IS DISTINCT FROM 'B')
"""
