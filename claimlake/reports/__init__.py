"""The analyst's reports on cost, fraud and volume.

Every report takes a session and a source, which is a data folder or an open ``Book``. A claim
belongs to the incident with its ``incident_id`` and to the policy with its own ``policy_number``,
and a report leaves it out if it lacks one that the report needs. Text is compared exactly.
"""
