"""Registry of streaming views and output tables, keyed by name."""

from tallyweir.jobs import errors, hosts, logs, mirror, requests, topics, words
from tallyweir.stores import ERROR_TOTALS, OFFSETS, Table
from tallyweir.streaming.at_least_once import GROUP_POSITIONS
from tallyweir.streaming.views import StreamView

VIEWS: dict[str, StreamView] = {
    view.name: view
    for view in (
        topics.DecodedRecords(),
        topics.CleanCopy(),
        topics.BatchRanges(),
        topics.TopicThroughput(),
        words.WordExport(),
        words.TopWords(),
        words.FrequentWords(),
        errors.SlidingErrorCounts(),
        errors.ErrorPatternCatalog(),
        hosts.HostStatus(),
        hosts.HostErrorSessions(),
        hosts.SilentHosts(),
        hosts.WarningsBeforeErrors(),
        requests.RequestTraces(),
    )
}

# Output tables that can be read directly. A view's output comes from its ``report`` method instead.
TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        OFFSETS,
        GROUP_POSITIONS,
        ERROR_TOTALS,
        logs.READ_TALLIES,
        logs.LOG_ARCHIVE,
        logs.ARCHIVED_RANGES,
        mirror.MIRRORED_RECORDS,
        mirror.TRANSLATED_POSITIONS,
        topics.CLEAN_RECORDS,
        words.BATCH_WORDS,
        words.EXPORTED_WORDS,
        words.GROUP_WORDS,
        words.WORD_TOTALS,
    )
}
