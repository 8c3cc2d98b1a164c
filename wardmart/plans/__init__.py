"""Ready-made jobs, each a function of a session and the folder of an extract that gives a DataFrame.

A job plans the whole way from the source tables to its answer. One that stores tables does so in a
new warehouse in the shared checkpoint folder, and returns what it reads back from them. ``sql/``
states in plain SQL what the jobs return, for the tests to compare with.
"""
