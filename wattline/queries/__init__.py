"""Ready-made queries: functions of a session and the folder of a `Dataset`.

Each one runs an operator or job end to end. Those that store something do so in a new
`Workspace` and leave the input untouched. Where plain SQL can state a query's result, that SQL
lies in `sql/<name>.sql`, and the tests compare the two.
"""
