-- uses: checked_responses
SELECT response_id, request_kind, problem FROM checked_responses
