SELECT id, is_deleted, is_deleted IS TRUE AS counts_as_deleted FROM user_logs
