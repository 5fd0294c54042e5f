"""End-to-end jobs. Each is a function of (spark, data_dir, **params) returning a DataFrame.

* ``clicks``  - per-record transforms, running values, watermarks, event-time and processing-time windows
  over the parsed click stream;
* ``pairs``   - running and current sums, minimums and totals over keyed numeric tuples;
* ``words``   - tokens, batch word counts (from tables or text files) and per-token running counts;
* ``feed``    - the raw click feed: parsing, quarantine and windows;
* ``visits``  - headerless visit CSV: loading, quarantine and SQL filter-and-copy;
* ``cdc``     - change capture: parsing, routing, snapshot handover, restarts, current state;
* ``streams`` - the streaming jobs, run as checkpointed Structured Streaming queries;
* ``custom``  - user-supplied Python functions per record, per key and per window;
* ``jdbc``    - copies between the data and external database tables.

``python -m rill <module>.<job> <data_dir>`` runs any of them from the command line.
"""
