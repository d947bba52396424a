"""Read-only reports for tuning the policy and previewing the effects of a job."""
