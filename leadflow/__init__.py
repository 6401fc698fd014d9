"""leadflow: a Spark job that turns CRM contacts and ERP customers into one
deduplicated table of marketing leads.

The building blocks are plain DataFrame-to-DataFrame functions:

* ``leadflow.sources``: saved CRM pages, ERP tables (files or JDBC), the
  Leads target table;
* ``leadflow.functions``: column expressions for email keys, names, flags
  and audit stamps;
* ``leadflow.operators``: profile joins, matching, quality measures and the
  keyed upsert;
* ``leadflow.plans``: the job's stages and the daily job composed of them;
* ``leadflow.streaming``: the CRM extract and lead upsert as streams.
"""

__version__ = "0.1.0"
