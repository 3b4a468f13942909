"""Individual warehouse build steps as queries, for tracing an unexpected value to the rule that produced it.

Each step applies the same expression or operator as the builders to a full table from a source folder.
"""
