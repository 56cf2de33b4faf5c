"""Job entry points. Each job reads a directory of tables and returns its report as a DataFrame.

`source` is the input directory or a `Tables` instance. Jobs that also write files take a `target`
directory, where they publish one output version; see `grantscope.jobs.publishing`.
"""
