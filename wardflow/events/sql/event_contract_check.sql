-- uses: checked_messages
SELECT message_id, len(reasons) = 0 AS valid, reasons FROM checked_messages
