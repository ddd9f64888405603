"""Multi-label text classification on Spark: text to emotions to emoji.

Subpackages: ``functions`` (column expressions and label sets), ``sources``
(table readers, writers and storage), ``operators`` (featurisation,
sampling, scoring, training, evaluation), ``plans`` (the jobs, each a
function of a session and a tables folder) and ``streaming`` (the stream
scorer).
"""
