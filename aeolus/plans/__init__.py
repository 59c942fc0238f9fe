"""Jobs over a table folder.

Each public function takes ``(spark, root)`` -- a session and the folder that
holds the stored tables -- plus keyword parameters with the documented
defaults, and returns the job's result as a DataFrame.  Jobs with side
effects (table writes, topics) write below the session's checkpoint folder
and return the written result.
"""
