from closebell.cli import main

raise SystemExit(main())
