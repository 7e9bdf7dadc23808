"""Tables updated incrementally from file streams.

Rows may arrive months late and must never be dropped, so no watermarks are used. Permanent state is
kept in stored tables partitioned by month, and each micro-batch reads only the months it affects.
Each job processes the available data and stops; rerun it on the same mart to resume.
"""
