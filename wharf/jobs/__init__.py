"""Jobs over a folder of raw tables, each a function of (spark, folder).

* :mod:`~wharf.jobs.catalog`: provisioning declared tables, checking
  partition declarations, locators and load requests.
* :mod:`~wharf.jobs.loads`: loading log files and device records.
* :mod:`~wharf.jobs.tables`: reads, writes and partition changes on the
  day-and-platform log table, statistics, and load-request replay.
* :mod:`~wharf.jobs.records`: record encoding and pre-load audits.
* :mod:`~wharf.jobs.bus_reports`: delivery, payload and lateness reports.
* :mod:`~wharf.jobs.upkeep`: erasing users and compacting leaves.
* :mod:`~wharf.jobs.payments` and :mod:`~wharf.jobs.reports`: recovered and
  unusual payments, active users, device states, and routes compared.
* :mod:`~wharf.jobs.publishing` and :mod:`~wharf.jobs.streams`: topics,
  subscriptions, relays and stream state.
"""
