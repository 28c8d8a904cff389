"""Small bug-row tables built by the tests. All names and texts are made up."""

from __future__ import annotations

import datetime as dt

from bugscope.sources.tables import BUG_ROWS_SCHEMA

FETCHED = dt.datetime(2017, 1, 2, 11, 0, 0)


def ts(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# Two exports: (bug_id, product, component, assignee, status, resolution, summary, changed).
ALPHA = [
    (1, "Editor", "General", "marco.rossi@example.org", "RESOLVED", "FIXED", "Stack overflow in buf_read_line()", "2015-03-01 09:15:00"),
    (2, "editor", "general", "pat", "NEW", " ---", "Double free: free() then free ()", "2015-07-04 09:59:59"),
    (3, "Mailer", "IMAP", "Giulia@example.org", "VERIFIED", "FIXED", "Network drops in net_sock_open.", "2016-01-01 00:00:00"),
    (4, "Mailer", "General", "pat", "CLOSED", "WONTFIX", "Unauthenticated disk access", "2016-12-31 23:59:59"),
    (5, "Panel", "UI", "luca99@example.org", "CONFIRMED", " ---", "", "2016-03-27 02:30:00"),
    (6, "Panel", "UI", "Pat", "NEEDINFO", " ---", 'Cheap "dark" theme, g_free broken', "2014-05-05 14:00:00"),
]
BETA = [
    (1, "Editor", "Core", "pat", "VERIFIED", "FIXED", "SIGSEGV in buf_read_line and buf_read_line", "2016-02-02 14:10:00"),
    (2, "Shell", "Core", "marco.rossi@example.org", "REOPENED", " ---", "Insecure I/O over the internet", "2013-08-08 09:00:00"),
    (3, "Shell", "General", "marco@example.net", "NEEDSINFO", " ---", "12345", "2013-09-09 23:00:00"),
]

LEXICON = ["Marco", "Giulia", "Luca", "Sara", "ROSSI", "DE LUCA", "D'AMICO"]


def bug_rows(spark, extra=()):
    """The two exports as bug rows, plus ``extra`` full rows."""
    data = []
    for file, rows in (("/exports/alpha.csv", ALPHA), ("beta.csv.bz2", BETA)):
        for bug_id, product, component, assignee, status, resolution, summary, changed in rows:
            data.append((bug_id, file, product, component, assignee, status, resolution, summary, ts(changed), FETCHED))
    data.extend(extra)
    return spark.createDataFrame(data, BUG_ROWS_SCHEMA)


def lexicon(spark):
    return spark.createDataFrame([(t,) for t in LEXICON], "token string")
