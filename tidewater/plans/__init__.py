"""End-to-end jobs over a folder of tables: each is ``job(spark, root) -> DataFrame``.

``root`` holds the raw tables (``readings``, ``reading_lines``,
``stream_chunks``, ``measurements``, ``messages``, ``text_lines``,
``traffic_lines``). Jobs that write files, topics or quarantine tables put
them in ``out`` when given, else in a fresh folder under
``spark.checkpoint.dir``, and return what they wrote, read back.
"""
