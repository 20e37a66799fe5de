SELECT line_id, merchant FROM tidy_transactions JOIN narrations USING (narration)
