"""Row-level expressions, built as Spark SQL strings.

Strings work in both ``selectExpr`` and SQL routine bodies, so each formula is defined once. A
string also reaches the JVM in one call, whereas every ``Column`` operator takes several. All string
values are quoted through ``literals``.
"""
