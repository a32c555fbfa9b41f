"""Ready-made jobs over a table folder.

Every public function here takes ``(spark, tables)``: a session and the
folder holding the replica logs and source tables as ``<name>.parquet``.
Optional keyword arguments (``as_of``, user names, target folders) default to
the reporting clock (see ``estela.session``) and to fresh folders under the
cluster's shared work folder.
"""
