"""Named jobs over a folder of input tables.

Every public function here takes ``(spark, tables_dir)`` (plus optional
parameters) and returns a DataFrame; jobs that must also persist something
write it under a fresh run folder of the session's work root (see
``armfold.session``) or under an output folder passed by the caller.
"""
