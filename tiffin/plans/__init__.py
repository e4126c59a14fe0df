"""Jobs: functions of ``(spark, folder)`` that read the marketplace tables from
``folder`` and run one report, audit or cleaning stage over them."""
