"""One ingestion job per log family.

Each job has the shape ``ingest_x(lines) -> DataFrame``: it takes raw rows
``(line, source_file)`` (any table; rows of other families are skipped by file
name) and returns one typed row per input line plus ``line``, ``source_file``
and ``reject_reason``.  ``reject_reason`` is null exactly for good rows, and a
rejected row has null typed columns, so good plus rejected rows always equal
input rows.  Pass ``strict=True`` to fail the job on the first rejected line.
"""

from bidtrail.ingest.access import ingest_access_log
from bidtrail.ingest.exchange import ingest_exchange_requests, ingest_exchange_responses
from bidtrail.ingest.native import (ingest_native_notifications, ingest_native_requests,
                                    ingest_native_responses)
from bidtrail.ingest.openrtb import (ingest_openrtb_notifications, ingest_openrtb_requests,
                                     ingest_openrtb_responses, ingest_supply_responses)
from bidtrail.ingest.optimiser import (ingest_notification_errors, ingest_optimiser_notifications,
                                       ingest_optimiser_responses)
from bidtrail.ingest.tracking import (ingest_counters, ingest_deliveries, ingest_first_hits,
                                      ingest_pixel_log, ingest_profile_targeting)

# Log family -> ingestion job.
INGEST_JOBS = {
    "opt_responses": ingest_optimiser_responses,
    "opt_notif": ingest_optimiser_notifications,
    "opt_notif_error": ingest_notification_errors,
    "openrtb_requests": ingest_openrtb_requests,
    "openrtb_responses": ingest_openrtb_responses,
    "openrtb_notifications": ingest_openrtb_notifications,
    "ssp_responses": ingest_supply_responses,
    "native_requests": ingest_native_requests,
    "native_responses": ingest_native_responses,
    "native_notifications": ingest_native_notifications,
    "exchange_requests": ingest_exchange_requests,
    "exchange_responses": ingest_exchange_responses,
    "ih_access": ingest_access_log,
    "show": ingest_deliveries,
    "rh_pixel": ingest_pixel_log,
    "first_hits": ingest_first_hits,
    "counters": ingest_counters,
    "profile": ingest_profile_targeting,
}

__all__ = ["INGEST_JOBS", *sorted(f.__name__ for f in INGEST_JOBS.values())]
